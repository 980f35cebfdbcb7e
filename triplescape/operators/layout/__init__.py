"""Force-directed layout based on Fruchterman and Reingold (1991), with distances adjusted for node size.

For vertices a and b, let delta = position(a) - position(b) and D = |delta| - 2 (size(a) + size(b)), the gap
between the two nodes. With k the ideal distance, b exerts a repulsive force of delta k^2 / D^2 on a, and an
edge between them exerts an attractive force of -delta D / k on a.
"""
