"""wattgrid: Spark jobs that prepare and forecast regional electricity load.

Weather-station readings are put on a half-hour timeline, gaps are filled,
stations are combined by population weight, calendar and school-holiday
features are added, a seasonal mean is subtracted from the load, one residual
regressor is fitted per area, and forecasts are summed to a national total.

Every step is a DataFrame-in, DataFrame-out function; ``wattgrid.plans``
composes them into named jobs that read the input tables from a folder.
"""

__all__ = ["config", "session"]
