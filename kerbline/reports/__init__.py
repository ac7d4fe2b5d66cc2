"""Traffic reports and audits of the underlying loads, files and logs."""
