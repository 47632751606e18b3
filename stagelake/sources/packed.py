"""Packed stages: many text files stored as one table of ``file_path, line_no, line_text``.

A packed stage is cheap to store and transfer, and can be queried like any table. Jobs that process
individual files can restore them with :func:`unpack_stage`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stagelake.sources.named_files import write_lines
from stagelake.sources.stage import Stage
from stagelake.sources.storage import Folder


def unpack_stage(packed: DataFrame, location: str) -> Stage:
    """Write the packed files to a stage under their original names, compressing ``.gz`` files.

    This takes one scan and one shuffle, and the files are written and named on the executors. A path
    that resolves outside the stage raises an error.
    """
    write_lines(packed, Folder(packed.sparkSession, location))
    return Stage(packed.sparkSession, location)
