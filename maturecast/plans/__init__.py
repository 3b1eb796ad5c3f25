"""The report's stages composed from operators: dimensions, performance table, series, models, reports."""
