"""The warehouse that combines the models from all subject areas."""
