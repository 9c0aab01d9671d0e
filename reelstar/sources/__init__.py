"""Source extracts: declared-schema reads and the cleaned views built on them."""

from reelstar.sources.tables import Sources, read_source
from reelstar.sources.clean import (
    current_rentals,
    current_renters,
    distinct_payments,
    payments_per_rental,
    rental_measures,
)
