"""Column expressions over acceleration samples.

Each sample has acceleration without gravity (``acc_x``, ``acc_y``, ``acc_z``)
and with gravity (``acc_xg``, ``acc_yg``, ``acc_zg``). The derived channels
below are plain JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_CHANNELS = ["acc_x", "acc_y", "acc_z", "acc_xg", "acc_yg", "acc_zg"]
DERIVED_CHANNELS = ["acc", "accg", "g_x", "g_y", "g_z", "g", "tilt_xy", "tilt_xz", "tilt_yz"]
ALL_CHANNELS = RAW_CHANNELS + DERIVED_CHANNELS


def norm3(x: Column, y: Column, z: Column) -> Column:
    """Euclidean norm of three components; null when any component is null."""
    return F.sqrt(x * x + y * y + z * z)


def derived_channel_columns() -> dict[str, Column]:
    """Norms, gravity components, gravity norm and tilt angles, by channel name.

    ``tilt_xy``, ``tilt_xz`` and ``tilt_yz`` are the arcsines of the z, y and x
    gravity components over the gravity norm; a zero norm gives null.
    """
    gx = F.col("acc_xg") - F.col("acc_x")
    gy = F.col("acc_yg") - F.col("acc_y")
    gz = F.col("acc_zg") - F.col("acc_z")
    g = norm3(gx, gy, gz)

    def tilt(component: Column) -> Column:
        return F.when(g != 0, F.asin(component / g))

    return {
        "acc": norm3(F.col("acc_x"), F.col("acc_y"), F.col("acc_z")),
        "accg": norm3(F.col("acc_xg"), F.col("acc_yg"), F.col("acc_zg")),
        "g_x": gx,
        "g_y": gy,
        "g_z": gz,
        "g": g,
        "tilt_xy": tilt(gz),
        "tilt_xz": tilt(gy),
        "tilt_yz": tilt(gx),
    }


# Behaviour codes of labels 0 to 18, in label order: a letter (the posture or
# movement family) and a digit (the action), used for partial credit.
BEHAVIOR_CODES = [
    "A_0", "A_1", "A_2", "A_3", "D_4", "A_5", "B_1", "B_5", "B_2", "B_3",
    "B_0", "A_6", "C_1", "C_3", "C_0", "B_6", "C_2", "C_5", "C_6",
]
N_CLASSES = len(BEHAVIOR_CODES)
