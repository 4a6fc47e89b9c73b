"""Latest values, history and upserts for revised, duplicate and late-arriving observations."""
