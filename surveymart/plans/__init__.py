"""The data model as lazy DataFrame plans: staging, the star schema, enrollment and scoring."""
