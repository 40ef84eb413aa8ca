"""recordflow: clean, audit and link messy people records, tag them with a
classifier, and measure audio recordings, all as Spark DataFrame jobs.

Modules:

- ``recordflow.functions``: Column -> Column cleaners (names, phones, emails,
  cities, dates, pay, flags, skills) and audio metric formulas.
- ``recordflow.operators``: DataFrame -> DataFrame steps (conforming sources,
  audits, entity resolution, master records, tagging, audio decoding).
- ``recordflow.sources``: readers and writers (tables, CSV, JSON, audio files,
  stored snapshots).
- ``recordflow.plans``: end-to-end jobs (merge, tag, analyse recordings).
- ``recordflow.streaming``: Structured Streaming jobs over the same logic.
"""

__version__ = "0.1.0"
