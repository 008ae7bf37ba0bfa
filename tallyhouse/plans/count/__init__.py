"""The official count: state winners, electors, announcements and the results map."""
