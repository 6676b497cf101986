"""Every report and job as a function of a session and the folder of a snapshot.

These functions only wire sources to operators and plans. Those that write take an ``output``
folder; without one they write to a new folder in scratch space. A job with isolated steps raises
``StepsFailed`` if any failed, after it has completed the others.
"""
