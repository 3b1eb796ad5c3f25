"""maturecast: forecast how a day's advertising metrics mature, on Spark.

Builds the daily performance table (realized grains beside their hour-22
early readings), rolls it into daily series per segment, fits grouped
linear models on mature days and produces report tables of early, realized
and expected values.
"""

__version__ = "0.1.0"
