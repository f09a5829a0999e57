"""Time unit constants and default settings."""

from dataclasses import dataclass

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# The first second of the year 10000. Larger timestamps are usually milliseconds sent as seconds.
EPOCH_SECONDS_LIMIT = 253_402_300_800

USD = "USD"


@dataclass(frozen=True)
class LoadDefaults:
    """Defaults for a load request that omits products, start or end.

    Bounds are epoch seconds, both inclusive. An empty ``products`` selects every product in the source.
    """

    products: tuple[str, ...] = ()
    start: int = 0
    end: int = EPOCH_SECONDS_LIMIT


# Request defaults for the built-in queries: 2025-11-17T00:00:00Z to 2025-11-24T23:59:59Z.
DEFAULTS = LoadDefaults(("AAA-USD", "BBB-USD"), 1_763_337_600, 1_764_028_799)
