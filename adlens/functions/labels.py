"""Report dimension labels derived from coded columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "未知"   # "unknown"
OTHER = "其他"     # "other"

# Carrier names by ispid, used when ispname is the unknown marker.
CARRIER_BY_ISPID = {1: "移动", 2: "联通", 3: "电信", 4: "其他"}
# Network names by networkmannerid, used when the name is the unknown marker.
NETWORK_BY_ID = {1: "2G", 2: "3G", 3: "wifi", 5: "4G"}
# Device classes by devicetype: phone, tablet.
DEVICE_CLASS_BY_TYPE = {1: "手机", 2: "平板"}
# Operating systems by code (read from devicetype or from client).
OS_BY_CODE = {1: "Android", 2: "ios"}


def _lookup(code: Column, mapping: dict, default: str) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr.otherwise(default)


def carrier() -> Column:
    """``ispname``, or the carrier of ``ispid`` when the name is the unknown marker."""
    name = F.col("ispname")
    return F.when(name == UNKNOWN, _lookup(F.col("ispid"), CARRIER_BY_ISPID, UNKNOWN)).otherwise(name)


def network() -> Column:
    """The network name, or the label of its code when the name is the unknown marker."""
    name = F.col("networkmannername")
    return F.when(name == UNKNOWN, _lookup(F.col("networkmannerid"), NETWORK_BY_ID, OTHER)).otherwise(name)


def device_class() -> Column:
    """Phone, tablet or other from ``devicetype``."""
    return _lookup(F.col("devicetype"), DEVICE_CLASS_BY_TYPE, OTHER)


def os_from_devicetype() -> Column:
    """Operating system read from the device-type code."""
    return _lookup(F.col("devicetype"), OS_BY_CODE, OTHER)


def os_from_client() -> Column:
    """Operating system read from the client code."""
    return _lookup(F.col("client"), OS_BY_CODE, OTHER)
