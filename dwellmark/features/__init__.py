"""Feature pipeline stages that are fitted on the training months and applied to other data without refitting."""
