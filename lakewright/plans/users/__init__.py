"""User pipelines: from nested API responses, through the users_created topic, to the user tables."""
