from triplescape.cli import main

main()
