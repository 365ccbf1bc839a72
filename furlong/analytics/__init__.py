"""Form, market and track analysis over the raw tables.

The data may be heavily skewed by race, horse, trainer or meeting, so window functions here never run over
raw starts. Rows are pre-aggregated to a coarser grain, such as one row per day, and the result is joined
back with ``skew_join``. Where the order of individual starts matters, ``OrderedGroups`` splits the group
into slices.
"""
