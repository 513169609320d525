SELECT * EXCLUDE (state) FROM stored WHERE state = 'reloaded'
