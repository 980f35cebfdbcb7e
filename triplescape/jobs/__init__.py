"""End-to-end jobs that run operators on their input and commit the results to a target."""
