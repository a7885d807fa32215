"""Learning analytics on Spark.

Turns the click log, assessments and enrolment tables of an online learning
platform into weekly engagement scores and trajectory archetypes, early
fail-or-withdraw risk predictions with their evaluation, and content-based and
collaborative course recommendations with holdout metrics.

Every operator takes and returns DataFrames; only model fits and writes run
Spark jobs eagerly.
"""

__version__ = "0.1.0"
