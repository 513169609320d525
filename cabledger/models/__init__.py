"""Models of fares, durations, tips, destinations and demand.

Each model uses all of its training trips, aggregated in one scan into counts and sums per feature
combination. Fitting runs on those aggregates, and scoring takes one more scan with no shuffle.
"""
