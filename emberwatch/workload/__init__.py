"""Scheduler event analyses for applications, jobs, stages, tasks, executors and hosts."""
