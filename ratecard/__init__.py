"""ratecard: telecom tariff management on Apache Spark.

The library keeps a numbering plan (dialling prefixes grouped into destination
groups), carriers' costs per prefix, and a catalogue of products that price each
group with a rule over one carrier's cost.  It loads uploaded rate and
numbering-plan decks, replays them in arrival order, and produces selling-rate
sheets in exact decimal arithmetic.  Every job is a DataFrame plan made of
built-in Spark operators, so the same code prices one product on a laptop or the
whole catalogue on a cluster.
"""

__version__ = "0.1.0"
