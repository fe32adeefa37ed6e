"""Sources: export tables with declared schemas and raw delimited lines."""
from relnorm.sources.exports import Exports, read_export

__all__ = [
    "Exports", "read_export",
    
]
