"""fleetpulse: device-fleet telemetry analytics on Spark DataFrames.

The library turns raw gateway and device heartbeats, nested oven machine
events and hub capture envelopes into connectivity, outage, cohort and
oven-quality tables.  Operators are pure ``DataFrame -> DataFrame``
functions in :mod:`fleetpulse.operators`; named queries over a folder of
tables live in :mod:`fleetpulse.plans`; batch jobs that write their
results and streaming jobs live in :mod:`fleetpulse.plans` and
:mod:`fleetpulse.streaming`.
"""

__version__ = "0.1.0"
