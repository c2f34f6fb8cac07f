"""boheom: a Spark warehouse for monthly insurance statistics.

Raw response pages of a paginated statistics API are parsed, cut at their
announced totals and mapped into typed fact tables; the facts are checked for
nulls, repeated keys and column limits, and summarised into a monthly
per-company mart. Every step is a lazy DataFrame plan so that Catalyst and
the adaptive executor choose the physical strategy.
"""

__version__ = "0.1.0"
