"""The warehouse and the jobs that load it: batch run, incremental loads, replays, dashboard."""
