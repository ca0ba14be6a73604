"""Jobs: each takes a session and the landing folder and returns a DataFrame.

Read-only reports derive the curated (silver) rows in the same plan, so one
job reads the landing files once and Catalyst optimizes the whole pipeline;
jobs that write tables run the full write path under a fresh folder of the
session's shared checkpoint directory and return what they read back.
"""
