"""DataFrame -> DataFrame operators over reviews, change events and exports."""
