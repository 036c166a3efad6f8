"""Fixed schemas of the stored tables, the delivered file tables and the element keys.

Nothing is inferred: every reader passes one of these schemas.
"""

from pyspark.sql import types as T

ROOMS = T.StructType(
    [
        T.StructField("RoomID", T.LongType(), False),
        T.StructField("RoomName", T.StringType(), True),
    ]
)

# Birthday comes first: this is the stored column order, and positional writers rely on it.
STUDENTS = T.StructType(
    [
        T.StructField("Birthday", T.TimestampType(), True),
        T.StructField("StudentID", T.LongType(), False),
        T.StructField("Name", T.StringType(), True),
        T.StructField("RoomID", T.LongType(), True),
        T.StructField("Sex", T.StringType(), True),
    ]
)

DELIVERED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("run_id", T.IntegerType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

ROOM = "room"
STUDENT = "student"

# JSON keys each delivered element must carry, per kind.
REQUIRED_KEYS = {
    ROOM: ("id", "name"),
    STUDENT: ("birthday", "id", "name", "room", "sex"),
}

# Longest stored text, in UTF-16 code units after trailing spaces are removed.
ROOM_NAME_LIMIT = 9
STUDENT_NAME_LIMIT = 50
SEX_LIMIT = 1

# Outcome of one delivered element (or of a whole unreadable file) in a load.
BAD_FILE = "bad_file"
MISSING_FIELD = "missing_field"
NULL_KEY = "null_key"
BAD_TYPE = "bad_type"
SKIPPED = "skipped"
TOO_LONG = "too_long"
ORPHAN = "orphan"
STORED = "stored"
