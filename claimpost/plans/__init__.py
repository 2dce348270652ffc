"""Batch jobs, with one package per domain.

Each module defines DataFrame transformations, followed by the job functions that apply them to the
tables in ``data_dir``. Jobs that write output also take ``out_dir``.
"""
