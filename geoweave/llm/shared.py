"""Working tables in the folder that the driver and all executors share."""

from geoweave.sources.store import new_folder, passing_folder, stored

__all__ = ["new_folder", "passing_folder", "stored"]
