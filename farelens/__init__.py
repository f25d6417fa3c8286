"""farelens: Spark-native analytics of fare-card journey records.

Profiles and cleans raw journeys, measures demand by hour, day and mode,
builds origin-destination matrices and corridors, describes each rail
station by structural features, and models, segments and explains station
demand, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
