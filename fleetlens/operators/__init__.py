"""DataFrame-to-DataFrame operators over the trace tables.

- ``cohorts``: machine sets, co-located / online-only / batch-only cohorts, orphan audits.
- ``utilization``: machine samples tagged by time, per-machine and fleet / cohort series.
- ``containers``: container-hour means, lifetime means, reservations, request tiers, services.
- ``durations``: job, task and instance run times, spans, task-level checks.
- ``distributions``: frequency tables, range-wise prefix sums, CDFs, grids, percentiles,
  box summaries, histograms, densities, bands and sketches.
- ``dependencies``: task dependency graphs parsed from task names, task depths and critical paths.
- ``timeline``: what held before a row, and unbroken periods, for histories of any size.
- ``capacity``: reservations over time, batch work beside services, quiet periods.
- ``forecast``: hourly CPU forecasts; ``summaries``: percentiles from stored daily sketches.
- ``reliability``: failures by machine status, retries, stragglers, recurring workflows.
- ``current_state``: latest record per key, and merging new records into a stored table.
- ``quality``: repeated rows, incomplete rows, per-column null and range counts.
- ``ordering``: sorted output and previews.
"""
