"""Fixed parameters of the named jobs."""

from datetime import datetime, timezone

# Instant used as "now" when a job stamps rows, so reruns are reproducible.
NOW = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)
NOW_SQL = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

# Reference instant for booking state, availability and no-show checks.
AS_OF = datetime(2024, 2, 15, 12, 0, 0, tzinfo=timezone.utc)
AS_OF_SQL = "TIMESTAMPTZ '2024-02-15 12:00:00+00'"

# Room types and the amenity ladder a room's amenity list is a prefix of.
ROOM_TYPES = ["STUDY_ROOM", "GROUP_ROOM"]
AMENITY_LADDER = ["Wireless", "Sockets", "Marker Board", "Beamer", "Video Link", "Speakers"]
