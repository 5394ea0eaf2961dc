"""Reports, the load-clean-publish pipeline and runnable jobs."""
