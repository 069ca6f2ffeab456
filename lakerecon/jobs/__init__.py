"""Batch entry points. Each takes ``(spark, input_dir)`` and returns its main result.

- Given an ``output_dir``, a job writes its tables to a new directory under ``<output_dir>/runs``.
  Otherwise, it writes to a new directory under ``spark.checkpoint.dir``.
- Given a ``state_dir``, a job reads the registry, tags and ownership persisted there by earlier
  runs instead of the landed inputs. Only the jobs in ``runs`` and ``recovery`` modify that state.
"""
