SELECT e.*, package FROM dependency_events e JOIN repo_package_names USING (repo)
