from hypothesis import settings

# Disable deadlines because Arrow's lazy imports slow down the first example of a test.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
