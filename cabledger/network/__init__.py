"""Graph algorithms over the city, with zones as nodes and trips as weighted edges.

Trips are read once and aggregated to one row per route. Iterations are joins and aggregations over
those rows, so their cost does not grow with the number of trips. Each pass materializes its state
as a table, and the driver collects only the few metrics needed to check for convergence.
"""
