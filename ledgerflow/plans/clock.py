"""The instant that the reference SQL of the table jobs stamps.

2025-12-01 18:00 UTC is 2025-12-02 01:00 wall-clock time in Jakarta (UTC+7).
Jobs take ``as_of`` and default to the time at which they start; given
``REPORT_AS_OF`` they stamp what the SQL does.
"""

REPORT_AS_OF = "2025-12-01T18:00:00Z"
REPORT_AS_OF_JAKARTA = "2025-12-02 01:00:00"
