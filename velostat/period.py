"""Study periods: which monthly files a run reads and how results are scaled.

A period is the cross product of a list of years and a list of months, as
a study run takes them on its command line; it is not a date range.
Rates are per week, counting four weeks per requested month, and per year,
counting the requested years. Months whose file is absent still count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MONTHLY_FILE_TEMPLATE = "{year}{month:02d}_movements.json"


def monthly_file_name(year: int, month: int) -> str:
    """Name of the operator's monthly file, e.g. ``201705_movements.json``."""
    return MONTHLY_FILE_TEMPLATE.format(year=year, month=month)


@dataclass(frozen=True)
class StudyPeriod:
    years: tuple[int, ...]
    months: tuple[int, ...]
    # Files of these years, and files of these months, are not loaded; the
    # divisors are unchanged. The legacy exclusion skips year 2017 and every
    # May this way.
    exclude_years: tuple[int, ...] = field(default=())
    exclude_months: tuple[int, ...] = field(default=())

    def __post_init__(self):
        object.__setattr__(self, "years", tuple(int(y) for y in self.years))
        object.__setattr__(self, "months", tuple(int(m) for m in self.months))
        object.__setattr__(self, "exclude_years", tuple(self.exclude_years))
        object.__setattr__(self, "exclude_months", tuple(self.exclude_months))
        for m in self.months:
            if not 1 <= m <= 12:
                raise ValueError(f"month out of range: {m}")

    @property
    def n_weeks(self) -> int:
        """Weeks in the period at four weeks per requested month."""
        return len(self.years) * len(self.months) * 4

    @property
    def n_years(self) -> int:
        return len(self.years)

    def requested_files(self) -> list[str]:
        """Every requested file in request order, repeats kept."""
        return [monthly_file_name(y, m) for y in self.years for m in self.months]

    def loaded_files(self) -> list[str]:
        """Requested files that survive the exclusions, repeats kept."""
        return [monthly_file_name(y, m) for y in self.years for m in self.months
                if y not in self.exclude_years and m not in self.exclude_months]

    def distinct_loaded_files(self) -> list[str]:
        return list(dict.fromkeys(self.loaded_files()))

    def file_multiplicity(self) -> dict[str, int]:
        """How many times each loaded file is read (a month listed twice is
        read twice, as a union of the monthly inputs)."""
        counts: dict[str, int] = {}
        for name in self.loaded_files():
            counts[name] = counts.get(name, 0) + 1
        return counts


def full_years(years=(2017, 2018)) -> StudyPeriod:
    """All twelve months of the given years."""
    return StudyPeriod(tuple(years), tuple(range(1, 13)))
