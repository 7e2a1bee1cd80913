"""Run-time parameters of the audit.

Tolerances are held as exact decimals so that threshold tests never pass through
binary floating point. Every parameter can be set per run through the Spark
session configuration (``parcel_audit.<name>``); unset keys keep the defaults.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import SparkSession

CONF_PREFIX = "parcel_audit."


@dataclass(frozen=True)
class AuditConfig:
    """The five audit parameters.

    weight_variance_tolerance_lbs: billed minus billable weight must exceed this to fire gate 1.
    base_rate_variance_tolerance_usd: billed minus contract base must exceed this to fire gate 2.
    fuel_variance_tolerance_usd: billed minus expected fuel must exceed this to flag fuel.
    sla_grace_minutes: minutes after the guaranteed time before gate 5 fires.
    audit_carrier_code: carrier that fills NULL scan carriers and NULL portal carrier names
        and labels every EDI line. It is a default and a label, never a filter.
    """

    weight_variance_tolerance_lbs: Decimal = Decimal("1.0")
    base_rate_variance_tolerance_usd: Decimal = Decimal("0.05")
    fuel_variance_tolerance_usd: Decimal = Decimal("0.25")
    sla_grace_minutes: int = 15
    audit_carrier_code: str = "UPS"

    def __post_init__(self) -> None:
        for name in (
            "weight_variance_tolerance_lbs",
            "base_rate_variance_tolerance_usd",
            "fuel_variance_tolerance_usd",
        ):
            value = getattr(self, name)
            if not isinstance(value, Decimal):
                if isinstance(value, float):
                    raise TypeError(f"{name} must be a Decimal or a string, not a float")
                object.__setattr__(self, name, Decimal(str(value)))
        object.__setattr__(self, "sla_grace_minutes", int(self.sla_grace_minutes))
        object.__setattr__(self, "audit_carrier_code", str(self.audit_carrier_code))

    def with_overrides(self, **kwargs) -> "AuditConfig":
        return replace(self, **kwargs)

    @classmethod
    def from_mapping(cls, values: dict[str, object]) -> "AuditConfig":
        """Build from a mapping of parameter names to values; unknown names are an error."""
        known = set(cls.__dataclass_fields__)
        unknown = set(values) - known
        if unknown:
            raise KeyError(f"unknown audit parameters: {sorted(unknown)}")
        return cls(**values)

    @classmethod
    def from_spark_conf(cls, spark: SparkSession) -> "AuditConfig":
        """Read ``parcel_audit.<parameter>`` keys from the session.

        A key that is unset there is looked up as PARCEL_AUDIT_<PARAMETER> in the
        environment of the driver; without that the default holds.
        """
        values: dict[str, object] = {}
        for name in cls.__dataclass_fields__:
            raw = spark.conf.get(CONF_PREFIX + name, None) or os.environ.get(f"PARCEL_AUDIT_{name.upper()}")
            if raw is not None and raw != "":
                values[name] = raw
        return cls.from_mapping(values)


DEFAULT_CONFIG = AuditConfig()
