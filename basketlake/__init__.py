"""basketlake: a Spark sales and market-basket lake.

Loads invoice lines incrementally into a Bronze/Silver/Gold Parquet lake,
checks sources and contracts, builds a star schema with a holiday-aware
calendar, and derives sales summaries, product affinities, explainable
cross-sell recommendations and customer profiles as DataFrame operators.
"""

__version__ = "0.1.0"
