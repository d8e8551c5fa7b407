"""Structured Streaming jobs that update tables as files arrive.

Each job takes a dedicated folder for its tables and checkpoint, and resumes from it on restart.
With ``every=None``, it processes all available data and stops. With a trigger interval such as
``"30 minutes"``, it keeps running.

None of the jobs sets a watermark. Point-of-sale lines can arrive weeks late and must still count,
and identical lines are distinct records, so neither late data nor duplicates may be dropped.
"""
