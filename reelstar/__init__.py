"""reelstar: a PySpark film-rental warehouse.

Turns the operational rental tables of a film-rental chain into a star schema
(a month calendar, six dimensions and one rental fact table holding eight
aggregation grains), answers the management reports on top of it, and adds
data-quality checks, table maintenance, approximate and model-based analyses
and streaming variants of the monthly figures.

Everything runs as DataFrame plans; the driver only sees small scalars.
"""

__all__ = ["schemas", "session"]
