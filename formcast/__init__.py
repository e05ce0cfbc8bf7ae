"""formcast: weekly player-form features and per-segment points models on Spark.

The package turns weekly player and club statistics, depth charts, injury
reports and a player directory into one wide feature table (look-back
averages that exclude the current game, weekly club ranks, depth slots,
club injury counts), audits it, trains boosted-tree regressors per season
and position, and analyses their errors and feature relevance.

Layout:

- ``sources``: declared schemas and scans of the four feeds, CSV export.
- ``functions``: column expressions (game-id parsing, totals, look-back frames).
- ``operators``: DataFrame-to-DataFrame building blocks (look-back features,
  ranks, lookups, profiles, statistics, models, relevance).
- ``plans``: the jobs composed from them; each takes ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
