"""DataFrame -> DataFrame operators: features, calendars, drift tests, models and scoring."""
