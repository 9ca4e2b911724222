"""Multi-step jobs that persist their results: profile, clean, load, publish and refresh."""
