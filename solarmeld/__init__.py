"""solarmeld: solar-fleet telemetry harvesting as Spark DataFrame jobs.

Landed monitoring-API responses (station lists, device lists and minute-level
readings) are parsed, validated, classified and merged into keyed tables with
Spark's own expressions, so every step runs distributed and inside Catalyst.

Subpackages:

* ``sources``   - readers for landed tables and the paced REST fetchers.
* ``functions`` - reusable Column expressions (JSON, time stamps, numbers).
* ``operators`` - DataFrame-in, DataFrame-out steps.
* ``plans``     - named jobs that read landed tables and compose operators.
* ``streaming`` - Structured Streaming loaders and monitors.
"""

__version__ = "0.1.0"
