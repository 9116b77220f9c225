"""Graph algorithms for the travel network, where nodes are zones and links (edges) are routes.

Trips are first aggregated to one link per route. Each algorithm then iterates using joins and aggregations, with the
same implementation at every data size, and raises ``ConvergenceError`` rather than return unconverged results.
"""
