SELECT * FROM revised_zones
