"""Model interfaces used by jobs, each with a baseline implementation.

The baselines are small, deterministic and work offline. They let every job run and be tested end to end, but
are not meant to match the quality of a real model. Every job takes its models as arguments.
"""
