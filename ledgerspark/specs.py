"""Frozen configuration objects passed to the operators.

The operators never hard-code a rule: eligibility, identities and statement
layouts arrive as these dataclasses, so the same code serves any dotted chart
of accounts.  ``presets`` holds the values for the Brazilian feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from . import presets


@dataclass(frozen=True)
class EligibilityRules:
    """Registry filter: three exact status values and sector LIKE exclusions."""

    status: str = presets.ACTIVE_STATUS
    market: str = presets.LISTED_MARKET
    phase: str = presets.OPERATING_PHASE
    sector_exclusions: tuple[str, ...] = presets.SECTOR_EXCLUSIONS


SIX_RULES = EligibilityRules()
FIVE_RULES = EligibilityRules(sector_exclusions=presets.SECTOR_EXCLUSIONS_FIVE)


@dataclass(frozen=True)
class Term:
    """One side term of an accounting identity.

    ``codes`` are exact account codes; when ``level`` is set the term instead
    covers every code with that many segments under ``root``.
    """

    name: str
    sign: int = 1
    codes: tuple[str, ...] = ()
    root: str | None = None
    level: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Identity:
    """An accounting identity checked per filing: sum(sign * term) ~ 0."""

    terms: tuple[Term, ...]
    tolerance: float = 2.0
    passed: str = "CONSISTENTE"
    failed: str = "INCONSISTENTE"
    no_data: str = presets.NO_DATA


BALANCE_IDENTITY = Identity(
    terms=(
        Term("ativo", 1, root="1", level=2),
        Term("passivo", -1, root="2", level=2),
    ),
    passed="BALANCEADO",
    failed="DESEQUILIBRADO",
)

INCOME_IDENTITY = Identity(
    terms=(
        Term("receita", 1, codes=("3.01",)),
        Term("custo", 1, codes=("3.02",)),
        Term("lucro_bruto", -1, codes=("3.03",)),
    ),
)

CASH_FLOW_IDENTITY = Identity(
    terms=(
        Term("operacional", 1, codes=("6.01",)),
        Term("investimento", 1, codes=("6.02",)),
        Term("financiamento", 1, codes=("6.03",)),
        Term("cambial", 1, codes=("6.04",), required=False),
        Term("variacao", -1, codes=("6.05",)),
    ),
)

# The stored cash-flow status as first published leaves the exchange-rate term out.
CASH_FLOW_IDENTITY_WITHOUT_FX = Identity(
    terms=tuple(t for t in CASH_FLOW_IDENTITY.terms if t.name != "cambial"),
)


@dataclass(frozen=True)
class StatementSpec:
    """How one curated statement is built from the consolidated table."""

    code: str
    table: str
    labels: dict = field(default_factory=dict, hash=False, compare=False)
    identity: Identity = INCOME_IDENTITY
    rebuild_parents: bool = False
    keep_fixed_marker: bool = True


BALANCE_SHEET = StatementSpec(
    code="BP",
    table=presets.CURATED_TABLES["BP"],
    labels=presets.BALANCE_SHEET_LABELS,
    identity=BALANCE_IDENTITY,
    rebuild_parents=True,
    keep_fixed_marker=False,
)
INCOME_STATEMENT = StatementSpec(
    code="DRE",
    table=presets.CURATED_TABLES["DRE"],
    labels=presets.INCOME_STATEMENT_LABELS,
    identity=INCOME_IDENTITY,
)
CASH_FLOW = StatementSpec(
    code="DFC",
    table=presets.CURATED_TABLES["DFC"],
    labels=presets.CASH_FLOW_LABELS,
    identity=CASH_FLOW_IDENTITY,
)

STATEMENTS = (BALANCE_SHEET, INCOME_STATEMENT, CASH_FLOW)

# Key of one filing: company, reference date and version.
FILING_KEY = ("CNPJ_CIA", "DT_REFER", "VERSAO")
# Key of one company-date, across versions.
PAIR_KEY = ("CNPJ_CIA", "DT_REFER")
