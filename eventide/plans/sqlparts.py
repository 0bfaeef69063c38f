"""SQL fragments shared by the DuckDB reference queries of the jobs."""

# The action log with re-delivered copies removed.
ACTIONS = "(SELECT DISTINCT * FROM action_log)"

# White space removed by the jobs' trim: space, tab, line feed, carriage return, form feed, vertical tab.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def norm(col: str) -> str:
    """SQL for a value trimmed of white space and lower-cased."""
    return f"lower(trim({col}, {WS}))"


def blank(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR {col} = 'null')"


def local_day(col: str) -> str:
    """UTC+8 calendar date of a TIMESTAMPTZ column."""
    return f"CAST(({col} AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)"


# Columns of the action log in order, and those that hold timestamps.
ACTION_COLUMNS = ["log_id", "event_time", "recv_time", "game_id", "plat_id", "zone_id", "uin", "open_id", "role_id",
                  "action", "channel", "policy_id", "score", "amount", "client_ip", "device_id", "path", "tags", "ext"]
TIME_COLUMNS = {"event_time", "recv_time"}


def _text(c: str) -> str:
    return f"CAST(epoch_us({c}) AS VARCHAR)" if c in TIME_COLUMNS else f"CAST({c} AS VARCHAR)"


# An action as one text line, times in microseconds and nulls as 'null'.
ACTION_LINE = " || '|' || ".join(f"coalesce({_text(c)}, 'null')" for c in ACTION_COLUMNS)
