"""streamweave: enrich a mixed feed of customer profiles and money transactions on Spark.

The feed is one topic whose JSON messages carry either a profile or a transaction,
with no type tag. The library routes and parses the two kinds, joins each
transaction to its owner's contact details, delivers the result to an append-only
table and a keyed table, and offers curated tables and analytics over the same feed.
Every transform is a plain DataFrame function, so it runs on batch and streaming input.
"""

__version__ = "0.1.0"
