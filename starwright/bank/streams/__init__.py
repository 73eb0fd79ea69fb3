"""The bank's streaming jobs.

Each is a `StreamJob` that can continuously process an input directory. A companion function replays
stored feeds through the job, stopping and restarting it between loads, and returns the result.
"""
