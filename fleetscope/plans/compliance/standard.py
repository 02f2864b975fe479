"""Default rules for the standard server build. Every compliance job accepts overrides."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from fleetscope.validation import one_of, require

FIELDS = ("configured", "running")
COMPARISONS = ("equals", "at_least", "at_most", "matches")


@dataclass(frozen=True)
class SettingRule:
    """A validation rule that passes if a setting satisfies the comparison for any accepted value.

    Attributes:
        setting_name: Name of the setting, matched exactly.
        comparison: ``equals`` is case-insensitive, ``at_least`` and ``at_most`` require integers,
            and ``matches`` requires a full regular expression match.
        accepted: Values to compare against.
        or_recommended: Whether to also compare against the server's recommended value.
        fields: Fields to check, each independently. A configured value takes effect only
            once it is also the running value.
    """

    setting_name: str
    comparison: str
    accepted: Sequence[str] = ()
    or_recommended: bool = False
    fields: Sequence[str] = ("configured",)

    def __post_init__(self) -> None:
        require(
            {
                **one_of("comparison", self.comparison, COMPARISONS),
                f"fields must be among {FIELDS}": self.fields
                and set(self.fields) <= set(FIELDS),
                "accepted must be a list": not isinstance(self.accepted, str),
                "a rule needs a value to compare with": self.accepted
                or self.or_recommended,
            }
        )


SETTING_RULES = (
    SettingRule("RemoteDacConnectionsEnabled", "equals", ["1"], fields=FIELDS),
    SettingRule("OptimizeAdhocWorkloads", "equals", ["1"], fields=FIELDS),
    SettingRule("AgentXPsEnabled", "equals", ["1"], fields=FIELDS),
    SettingRule("DatabaseMailEnabled", "equals", ["1"], fields=FIELDS),
    SettingRule("MaxServerMemory", "equals", or_recommended=True),
    SettingRule("MaxDegreeOfParallelism", "at_most", or_recommended=True),
    SettingRule("TempdbFileCount", "equals", ["8"], or_recommended=True),
    SettingRule("MaximumJobHistoryRows", "at_least", ["1000"]),
    SettingRule("MaximumHistoryRows", "at_least", ["10000"]),
    SettingRule("ModelGrowthKb", "at_least", ["524288"]),
    SettingRule("AgentServiceState", "equals", ["Running"]),
    SettingRule("SaDisabled", "equals", ["True"]),
    SettingRule("PowerPlan", "equals", ["High Performance"]),
    SettingRule(
        "OperatorEmail",
        "matches",
        ["[A-Za-z0-9_.-]+@([A-Za-z0-9_-]+[.])+[A-Za-z]{2,4}"],
    ),
)

# Fleet-wide defaults, overridden by a server's declared settings.
DEFAULT_SETTINGS = {
    "RemoteDacConnectionsEnabled": "1",
    "OptimizeAdhocWorkloads": "1",
    "DatabaseMailEnabled": "1",
    "CostThresholdForParallelism": "50",
}


@dataclass(frozen=True)
class Requirements:
    """Installation requirements for every server.

    Attributes:
        procedures: Required stored procedures.
        drives: Required drive letters.
        jobs: Name suffixes of jobs that must be enabled and succeed regularly.
        job_period: Maximum age of a job's last success. Servers installed within it are exempt.
        trace_flags: Allowlist of trace flags. Each maps to the major version below which it is
            required, or to ``None`` if it is always required.
    """

    procedures: Sequence[str] = (
        "DatabaseBackup",
        "DatabaseIntegrityCheck",
        "IndexOptimize",
        "CommandExecute",
        "sp_WhoIsActive",
    )
    drives: Sequence[str] = ("C", "D", "F", "L", "S", "T")
    jobs: Sequence[str] = (
        "CommandLog Cleanup",
        "DatabaseIntegrityCheck - SYSTEM_DATABASES",
        "DatabaseIntegrityCheck - USER_DATABASES",
        "IndexOptimize - USER_DATABASES",
    )
    job_period: timedelta = timedelta(days=7)
    trace_flags: Mapping[str, int | None] = field(
        default_factory=lambda: {"1117": 13, "1118": 13, "3226": None}
    )
