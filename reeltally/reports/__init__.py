"""Business reports: the dashboard, charts, market shares and each title's performance over time."""
