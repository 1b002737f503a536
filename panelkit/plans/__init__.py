"""The batch jobs.

Every job takes a session and its :class:`~panelkit.sources.inputs.Inputs` (or the path of a data folder)
and returns its result as a DataFrame. Jobs with an ``output`` argument also publish it: they run at once
and write to that folder, or to a new one in the session's shared folder if none is given.
"""
