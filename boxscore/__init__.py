"""boxscore: player-statistics analytics as lazy Spark DataFrame operators.

The package turns two tables of basketball data -- player biographies and
season stat lines -- into profiles, career averages, season progressions,
leaderboards, head-to-head comparisons, similar-player searches and
strengths-versus-position reports.  It also scores recorded assistant
responses against expected phrases and maintains chat memory windows.

Every operator is a function ``DataFrame(s) -> DataFrame`` that only builds a
plan; nothing collects to the driver except :mod:`boxscore.plans.lookups`,
which shapes single answers for an interactive caller.

Sub-packages:

* :mod:`boxscore.sources` -- schemas, readers, the "current lines" view,
  ingestion jobs and file sinks.
* :mod:`boxscore.functions` -- column-expression helpers (rounding, text).
* :mod:`boxscore.operators` -- the analyses.
* :mod:`boxscore.plans` -- batch jobs, report templates, answer shaping and
  the named queries that bind operators to a folder of tables.
* :mod:`boxscore.streaming` -- Structured Streaming versions of the
  incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
