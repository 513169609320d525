"""Reports on revenue, demand, traffic and the fleet.

Each report takes validated ``trips``: either rows from the staging view or fact table, or rows
without zone names together with the ``zones`` lookup.

Each starts with a map-side partial aggregation. Later shuffles and sorts are keyed by zone and
calendar period, so hot zones and heavily duplicated rows do not cause task skew.
"""
