"""Load staged files into recoverable tables and analyse trips, weather and server logs on Spark."""

from stagelake.session import build_session
from stagelake.sources.formats import CsvFormat, JsonFormat
from stagelake.sources.stage import Stage
from stagelake.tables.database import Database, Table
from stagelake.tables.loading import OnError, copy_into

__all__ = [
    "CsvFormat",
    "Database",
    "JsonFormat",
    "OnError",
    "Stage",
    "Table",
    "build_session",
    "copy_into",
]
__version__ = "0.1.0"
