"""Backlog reconciliation and retry jobs for a registration back office, on Spark.

Staged customer and establishment records wait for screening by an outside
bureau; support staff file commands against tickets; a request history says
which screenings got an answer.  The jobs decide which messages to publish,
where to route contracts, which screenings to request again and which
unanswered requests to resend, and write those decisions as outbox tables,
stage snapshots and run reports.

Layout: ``sources`` reads inputs and writes outputs, ``functions`` holds
column helpers, ``operators`` the set-based building blocks, ``plans`` the
jobs built from them, ``streaming`` the streaming forms, and ``jobs`` one
runnable ``(spark, tables_dir)`` function per job.
"""
