"""The group's jobs, in one subpackage per area of work.

A job is a function of a session and the folder that holds the raw tables, and returns a ``DataFrame``.
Dates and limits are further arguments with defaults. A job that stores tables takes ``database``; without
it, they go to a new trial database in the shared folder.

``catalog`` lists the jobs. Where SQL can state a job's result, that statement is ``sql/<job>.sql`` in the
job's subpackage, and the tests hold the job to it.
"""
