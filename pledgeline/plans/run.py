"""Configuration for a single run of the promise job."""

from calendar import monthrange
from dataclasses import astuple, dataclass, field, replace
from datetime import date, datetime, timedelta
from hashlib import sha256

from pledgeline.operators.rule_list import RuleList
from pledgeline.plans.rules import standard_rules

WEB_STORE_ID = "380"
WINDOW_MONTHS = 16


def months_before(base_date: date, months: int) -> date:
    """Subtract `months` from `base_date`, clamping to the last day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 - months, 12)
    return date(year, month + 1, min(base_date.day, monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Run:
    """Parameters that, together with the input data, fully determine a result. Jobs never read the system clock.

    Attributes:
        clock: as-of timestamp, substituted for events that have not happened yet, such as a missing reservation.
        window_start: earliest promise date to publish; None publishes the full history.
        store: store whose reservations are looked up; None for all stores.
        business_unit: unit whose orders are looked up in the order system.
        history_start: earliest order-system snapshot date to read.
        rules: the ordered rules that assign responsibility.
    """

    clock: datetime
    window_start: date | None = None
    store: str | None = WEB_STORE_ID
    business_unit: str = "001"
    history_start: date = date(2020, 1, 1)
    rules: RuleList = field(default_factory=standard_rules, repr=False)

    @classmethod
    def rolling(cls, as_of: datetime, months: int = WINDOW_MONTHS) -> "Run":
        """Create a run whose publishing window starts `months` months before `as_of`."""
        return cls(as_of, months_before(as_of.date(), months))

    def days_earlier(self, days: int) -> "Run":
        """Return a copy with the as-of timestamp moved back by `days` and the window unchanged."""
        return replace(self, clock=self.clock - timedelta(days))

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint that changes whenever a parameter or rule changes."""
        return sha256(repr(astuple(self)).encode()).hexdigest()

    @property
    def now(self) -> str:
        """The as-of timestamp as a SQL literal."""
        return f"TIMESTAMP_NTZ'{self.clock}'"

    @property
    def today(self) -> str:
        """The as-of date as a SQL literal."""
        return f"DATE'{self.clock.date()}'"

    @property
    def in_window(self) -> str:
        """SQL predicate for lines whose promise date is in this run's publishing window."""
        if self.window_start is None:
            return "date_liv_initiale IS NOT NULL"
        return f"date_liv_initiale >= DATE'{self.window_start}'"

    @property
    def in_history(self) -> str:
        """SQL predicate for order-system snapshots dated on or after `history_start`."""
        return f"partition_date >= TIMESTAMP_NTZ'{self.history_start}'"


# Default run configurations: the March 2022 month-end close, and the same window one week
# later, after the subsequent daily extracts.
DEFAULT_RUN = Run.rolling(datetime(2022, 3, 31, 12))
FOLLOW_UP_RUN = Run(datetime(2022, 4, 7, 12), DEFAULT_RUN.window_start)
