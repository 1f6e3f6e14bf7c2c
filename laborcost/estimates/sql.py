"""DuckDB SQL over a data directory's tables for typical shift length, the only estimate with an exact result."""

from laborcost.operators.sql import eligible_timesheets

TYPICAL_SHIFT_LENGTH_SQL = f"""
WITH RECURSIVE sheets AS (
    SELECT branch_id, span::HUGEINT AS minutes FROM {eligible_timesheets()} WHERE branch_id IS NOT NULL AND span > 0
),
passes AS (
    SELECT branch_id, count(*) AS kept, sum(minutes) AS total, sum(minutes * minutes) AS squares,
        min(minutes) AS shortest, max(minutes) AS longest
    FROM sheets GROUP BY branch_id
    UNION
    SELECT branch_id, count(*), sum(minutes), sum(minutes * minutes), min(minutes), max(minutes)
    FROM passes JOIN sheets USING (branch_id)
    WHERE minutes BETWEEN shortest AND longest
        AND (kept * minutes - total) * (kept * minutes - total) <= 9 * (kept * squares - total * total)
    GROUP BY branch_id
)
SELECT branch_id, max(kept) AS measured_sheets, min(kept) AS kept_sheets,
    min(total)::DOUBLE / min(kept) AS typical_minutes, max(shortest)::INT AS shortest_kept,
    min(longest)::INT AS longest_kept
FROM passes GROUP BY branch_id
"""
