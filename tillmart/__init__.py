"""A PySpark retail data warehouse that builds a star schema, customer segments and reports from CSV extracts.

:class:`Warehouse` orchestrates full and incremental loads. Individual jobs and analyses are in :mod:`tillmart.plans`.
"""

from tillmart.plans.bronze.load import extract_paths
from tillmart.plans.warehouse.run import Load, Warehouse
from tillmart.session import build_session

__all__ = ["Load", "Warehouse", "build_session", "extract_paths"]
__version__ = "0.1.0"
