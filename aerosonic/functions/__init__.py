"""Column expressions: time parsing, rounding, geometry, source ids, projection."""

from aerosonic.functions.numeric import round_half_away
from aerosonic.functions.timeparse import parse_local_time, parse_iso_local_time, recording_slot
from aerosonic.functions.source_id import (
    encode_source_id,
    decode_source_id,
    decode_source_id_compat_key,
)
from aerosonic.functions.geometry import clip_interval, compass_bearing, horizontal_distance, distance_3d
from aerosonic.functions.projection import ALASKA_ALBERS, Albers, albers_forward, albers_inverse, reproject

__all__ = [
    "round_half_away",
    "parse_local_time",
    "parse_iso_local_time",
    "recording_slot",
    "encode_source_id",
    "decode_source_id",
    "decode_source_id_compat_key",
    "compass_bearing",
    "horizontal_distance",
    "distance_3d",
    "clip_interval",
    "Albers",
    "ALASKA_ALBERS",
    "albers_forward",
    "albers_inverse",
    "reproject",
]
